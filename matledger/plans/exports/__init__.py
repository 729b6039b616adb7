"""CSV import and export of worksheets."""
