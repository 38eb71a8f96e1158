"""Models trained on dimension history. Feature extraction, training and scoring run on Spark."""
