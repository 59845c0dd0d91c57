"""Feature preparation, forests, neural forecasters and evaluation."""
