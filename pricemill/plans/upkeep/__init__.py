"""Table maintenance jobs: data cleaning, upserts, and CSV import and export."""
