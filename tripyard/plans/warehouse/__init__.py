"""Loading, correcting, reshaping and exporting the warehouse."""
