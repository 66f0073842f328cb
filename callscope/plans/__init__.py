"""Jobs: the operators wired to the tables under a source folder."""
