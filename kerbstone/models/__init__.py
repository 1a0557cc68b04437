"""Models trained on cleaned tickets. Model size is independent of the training data volume."""
