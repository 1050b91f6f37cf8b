"""Features, models and evaluation for delay risk, delay severity, supplier risk and inventory."""
