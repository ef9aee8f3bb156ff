"""Sources: stored tables, landed feed pages and the live paged feed."""
