"""Jobs over the raw tables: each takes a SparkSession and the tables' folder."""
