"""Writers: CSV that round-trips, sharded XLSX workbooks, one folder per input file."""
