"""Statistical models of daily rate changes, and the chat question router."""
