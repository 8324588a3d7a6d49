"""Writers: feature and report tables, CSV exports, replay-safe appends, JDBC, messages."""
