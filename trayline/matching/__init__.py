"""Entity matching: modifiers to menu items, duplicate items and duplicate customers."""
