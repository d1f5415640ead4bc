"""The end-to-end validation plan and the output layouts for its entries."""
