"""Read ratings and catalogues from tables, text files and archives, and write results."""
