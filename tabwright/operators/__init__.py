"""Schema-agnostic DataFrame-to-DataFrame analyses that take column names as arguments."""
