"""Table readers, CSV interchange and the versioned table store."""
