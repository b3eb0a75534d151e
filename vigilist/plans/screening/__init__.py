"""Analysis of payment messages, their screening hits, and how both relate to the watchlists."""
