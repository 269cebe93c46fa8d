"""Test inputs and simple, unoptimized reference implementations used to verify results."""
