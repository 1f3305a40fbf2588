"""The analytic dataset (one row per employee), the statistics computed on it, and their exports."""
