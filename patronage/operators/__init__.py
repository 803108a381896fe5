"""``DataFrame -> DataFrame`` customer-analytics operators."""
