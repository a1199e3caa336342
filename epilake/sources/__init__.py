"""Feed schemas, feed readers, zone tables, CSV export and snapshot tables."""
