import sys

from cardscope.cli import main

if __name__ == "__main__":
    sys.exit(main())
