"""netpulse: telecom network and subscriber analytics on Spark."""
