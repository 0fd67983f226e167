"""Writers: lake, outbox, stream records, dimension tables and the catalog."""
