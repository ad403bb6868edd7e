"""Pipeline stages that chain multiple jobs, from scans through to evaluation reports."""
