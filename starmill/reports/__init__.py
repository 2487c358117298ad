"""Business reports on sales, customers, receivables and payables."""
