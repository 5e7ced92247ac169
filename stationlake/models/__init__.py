"""Jobs that fit models to the readings. Spark reduces the data to small aggregates, and NumPy solves the models."""
