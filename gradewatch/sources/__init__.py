"""I/O for input tables, CSV import and export, the record store and the models folder."""
