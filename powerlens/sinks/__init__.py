"""Writers: range replacement of the price tables and CSV exports."""
