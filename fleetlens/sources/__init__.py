"""Reading the sample table and the landing folder."""
