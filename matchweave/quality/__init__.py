"""Data quality checks. They only read and report; blocking a delivery is a separate, explicit step."""
