"""Market analytics on stored quotes and bars. Every function takes the raw table and cleans it."""
