"""``python -m shelfwise COMMAND ...`` runs the command line."""

from shelfwise.cli import main

main()
