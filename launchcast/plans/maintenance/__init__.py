"""Table maintenance: updates, and CSV import and export."""
