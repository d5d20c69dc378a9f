"""Plans: the table jobs of the stay analysis, each a DataFrame transform."""
