"""Features, models and customer segments built on the labels."""
