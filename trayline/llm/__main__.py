"""The command line: ``python -m trayline.llm <job> --source-dir ...``."""

from trayline.__main__ import main

if __name__ == "__main__":
    main(package="trayline.llm")
