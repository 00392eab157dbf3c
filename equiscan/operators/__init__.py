"""DataFrame -> DataFrame building blocks of the screen, the refresh, the universe and the audit."""
