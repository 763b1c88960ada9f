"""Batch jobs that maintain persisted tables. Each can be safely interrupted at any point and rerun."""
