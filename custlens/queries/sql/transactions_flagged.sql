SELECT * FROM {flags}
