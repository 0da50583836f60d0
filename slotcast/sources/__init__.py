"""Schema-validated warehouse reads, and storage for outputs and intermediate results."""
