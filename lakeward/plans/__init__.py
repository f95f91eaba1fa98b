"""End-to-end workflows built from the operators: provisioning, load strategies and validation."""
