"""Model training and persistence. Models are fitted with Spark ML and score DataFrames lazily."""
