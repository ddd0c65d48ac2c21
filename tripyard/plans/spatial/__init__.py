"""Reports on where trips start and end."""
