"""Analytics queries over the monthly close."""
