"""Point-of-sale analytics for fuel and convenience store transactions, on Spark."""
