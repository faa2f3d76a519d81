import sys

from flyby.cli import main

sys.exit(main())
