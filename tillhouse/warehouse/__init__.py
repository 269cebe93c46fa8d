"""The stored raw, staging and final tables, and the batch jobs that write them."""
