"""Column functions shared by batch, stream and reports."""
