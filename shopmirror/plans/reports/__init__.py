"""Reports on cancellations, revenue, customers and products."""
