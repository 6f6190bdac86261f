"""End-to-end jobs that load, transform, save and report."""
