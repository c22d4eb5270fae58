"""Table I/O: schemas, file storage, the catalog and temporary storage."""
