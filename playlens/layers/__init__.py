"""The medallion layers: bronze records, silver plays and gold tracks."""
