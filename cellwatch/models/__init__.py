"""Statistical models of cells and notes, trained and applied on Spark."""
