"""The 17 row checks and 15 count checks, implemented as steps that can run independently."""
