"""quire: PySpark jobs for wiki page indexing, profession classification and rating factorisation."""
