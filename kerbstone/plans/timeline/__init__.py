"""Reports on when tickets are issued."""
