"""End-to-end pipelines that read input folders or tables and write results."""
