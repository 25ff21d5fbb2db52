"""Writers for Parquet tables and CSV exports.

A writer takes a folder and the name of an output within it. Writing again replaces that one output
and leaves everything else in the folder alone. An output among whose files someone has put their
own is not replaced.
"""
