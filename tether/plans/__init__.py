"""Ready-made jobs: each takes a SparkSession and a folder of landed tables and
returns the job's result as a DataFrame."""
