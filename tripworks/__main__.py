import sys

from tripworks.cli import main

sys.exit(main())
