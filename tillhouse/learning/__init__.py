"""Machine learning models trained on sales and product data."""
