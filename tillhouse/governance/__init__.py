"""Data governance: column masking, shared views, catalog registration and exports."""
