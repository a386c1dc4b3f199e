import sys

from flowtally.cli import main

sys.exit(main())
