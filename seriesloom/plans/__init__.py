"""Named queries over the website exports. Each takes a SparkSession and the directory of input tables."""
