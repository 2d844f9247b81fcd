"""Reading and writing: schemas, file formats, atomic publishing and versioned tables."""
