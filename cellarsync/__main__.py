import sys

from cellarsync.cli import main

if __name__ == "__main__":
    sys.exit(main())
